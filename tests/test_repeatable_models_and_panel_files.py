"""Panel files keep names exactly; forests do not depend on how rows are partitioned."""

import numpy as np

from simwatch.models import suite


def labelled_rows(spark):
    random = np.random.default_rng(1)
    rows = [(str(k), float(k % 2), [float(x) for x in random.normal(k % 2, 1.5, 5)]) for k in range(300)]
    return spark.createDataFrame(rows, "iccid string, label double, features array<double>")


def test_forest_predictions_do_not_depend_on_partitions(spark):
    rows = labelled_rows(spark)
    found = []
    for parts in (1, 3, 8):
        model = suite.fit_model("rf", rows.repartition(parts))
        found.append({r.iccid: (r.prediction, round(r.score, 12)) for r in suite.predict(model, rows).collect()})
    assert found[0] == found[1] == found[2]
