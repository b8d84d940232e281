"""Licences are told from the notices that their publishers recommend."""

import pytest

from simwatch.llm import licences

GPL = ("This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU General Public License as "
       "published by\nthe Free Software Foundation{} ")
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
"""
NOTICES = [
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                           "products derived from this software without specific prior written permission."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
            "is furnished to do so, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be "
            "included in all copies or substantial portions of the Software."),
    ("MIT", "This project is licensed under the MIT License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance with "
                   "the License.\nYou may obtain a copy of the License at"),
    ("GPL-2.0-or-later", GPL.format(";", ";") + "either version 2 of the License, or\n(at your option) any later version."),
    ("GPL-3.0-or-later", GPL.format(":", ",") + "either version 3 of the License, or\n(at your option) any later version."),
    ("GPL-2.0-only", GPL.format(";", ";") + "version 2."),
    ("GPL-3.0-only", GPL.format(":", ",") + "version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not "
                "distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0. To view a copy of this license, visit"),
    ("Unlicense", "This is free and unencumbered software released into the public domain.\n\nFor more information about this license, see"),
]


@pytest.mark.parametrize("licence, notice", NOTICES)
def test_official_notices(licence, notice):
    assert licences.matched_rules(licences.sentence_ids(f"A heading\n{notice}\nSome more text.")) == [licence]


def test_every_licence_has_a_notice_here():
    assert {licence for licence, _ in NOTICES} == {licence for licence, _ in licences.RULES}


def test_quick_filter_passes_every_known_sentence():
    assert [s for s in licences.SENTENCES if not licences.SIGNS.search(s)] == []
    assert licences.sentence_ids("This is free and unencumbered software released into the public domain.") == ["unlicense"]
