"""Recognising licences in texts by their sentences.

Sentences are normalised and mapped to identifiers of known licence sentences; ordered
rules then match sequences of identifiers.  A rule's sentences must follow one another,
and a matched sentence serves no later rule, so put the longer sequences first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simwatch.llm.tables import read_table

#: Known sentences, normalised as in :func:`normalised`, and their identifiers.
SENTENCES = {
    "released under the mit license": "mit-notice",
    "licensed under the mit license": "mit-notice",
    "this project is licensed under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
    "of the software": "mit-notice-kept",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "licensed under the apache license version 2.0": "apache-2-notice",
    "licensed under the apache license version 2.0 the license": "apache-2-notice",
    "you may not use this file except in compliance with the license": "apache-compliance",
    "this work is licensed under the gnu general public license version 2": "gpl-2-notice",
    "this work is licensed under the gnu general public license version 3": "gpl-3-notice",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation version 2": "gpl-2-notice",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation version 3": "gpl-3-notice",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation either version 2 of the license or at your option any later "
    "version": "gpl-2-or-later",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation either version 3 of the license or at your option any later "
    "version": "gpl-3-or-later",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
    "following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission": "bsd-endorse",
    "this source code form is subject to the terms of the mozilla public license v 2.0": "mpl-2-notice",
    "licensed under cc by 4.0": "cc-by-4",
    "licensed under cc by sa 4.0": "cc-by-sa-4",
    "licensed under cc by nc 4.0": "cc-by-nc-4",
    "this work is licensed under cc by 4.0": "cc-by-4",
    "this work is licensed under cc by sa 4.0": "cc-by-sa-4",
    "this work is licensed under cc by nc 4.0": "cc-by-nc-4",
    "this work is licensed under a creative commons attribution 4.0 international license": "cc-by-4",
    "this work is licensed under a creative commons attribution sharealike 4.0 international license": "cc-by-sa-4",
    "this work is licensed under a creative commons attribution noncommercial 4.0 international license": "cc-by-nc-4",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: Licences and the sentence sequences that tell them, in the order in which they are tried.
RULES = [
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice-kept")),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-notice",)),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-2-notice", "apache-compliance")),
    ("Apache-2.0", ("apache-2-notice",)),
    ("GPL-2.0-or-later", ("gpl-2-or-later",)),
    ("GPL-3.0-or-later", ("gpl-3-or-later",)),
    ("GPL-2.0-only", ("gpl-2-notice",)),
    ("GPL-3.0-only", ("gpl-3-notice",)),
    ("MPL-2.0", ("mpl-2-notice",)),
    ("CC-BY-4.0", ("cc-by-4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    ("Unlicense", ("unlicense",)),
]
#: Every known sentence has one of these in it.
SIGNS = re.compile(r"licen[sc]|permi|redistribut|copyright|unencumbered", re.IGNORECASE)
#: A sentence that names a licence but is not known.
UNKNOWN = re.compile(r"\blicen[sc]ed? under\b")
#: A text is read in parts that end at a line's end, or at a full stop or the like before white space.
END = re.compile(r"[.:;!?]+(?=\s|$)|\n")
WORDS = re.compile(r"\w+(?:\.\d+)*")
#: Every run of words with which a known sentence begins.
BEGINNINGS = {sentence[:m.end()] for sentence in SENTENCES for m in re.finditer(r"\S+", sentence)}


def normalised(sentence: str) -> str:
    """Lower-case words and version numbers, one space apart."""
    return " ".join(WORDS.findall(sentence.lower()))


def sentence_ids(text: str) -> list[str]:
    """Identifiers of the licence sentences in a text, in order; ``unknown`` for unfamiliar ones.

    A known sentence fills one or more parts of the text.  It may be wrapped over several
    lines, hold marks that end other sentences, as in "free software; you can redistribute
    it", and begin or end with a line that has no such mark, as a heading has not.
    """
    if not SIGNS.search(text):
        return []
    parts = [part for p in END.split(text) if (part := normalised(p))]
    found, at = [], 0
    while at < len(parts):
        # The longest run of parts from here that is a known sentence.
        best, after, joined = None, at + 1, parts[at]
        for k in range(at + 1, len(parts) + 1):
            if joined not in BEGINNINGS:
                break
            if name := SENTENCES.get(joined):
                best, after = name, k
            joined = f"{joined} {parts[k]}" if k < len(parts) else ""
        if best:
            found.append(best)
        elif UNKNOWN.search(parts[at]):
            found.append("unknown")
        at = after
    return found


def matched_rules(ids: list[str]) -> list[str]:
    """Licences told by a sequence of sentence identifiers, in order of their rules."""
    left, found = list(ids), []
    for licence, sequence in RULES:
        at, size = 0, len(sequence)
        while at + size <= len(left):
            if tuple(left[at:at + size]) == sequence:
                left[at:at + size] = [""] * size
                found.append(licence)
            at += 1
    return list(dict.fromkeys(found))


def with_licences(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, licences, sentences``, both arrays empty where there is nothing.

    Null and empty texts have no licence.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [sentence_ids(bytes(t.as_py() or b"").decode("utf-8", "replace")) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(matched_rules, ids), pa.list_(pa.string())),
                 pa.array(ids, pa.list_(pa.string()))], ["doc_id", "licences", "sentences"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        scan, "doc_id long, licences array<string>, sentences array<string>")


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in each row of ``documents``."""
    return with_licences(read_table(spark, root, "documents"))
