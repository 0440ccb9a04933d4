"""Models trained on the past and tested on the next period; the rows are made up."""

from __future__ import annotations

import random

from tachyard import schemas as S
from tachyard.models.walkforward import walk_forward


def _rows(counts):
    """Readings whose signals all follow the label, ``(normal, failures)`` per period."""
    draw, rows = random.Random(3), []
    for period, (normal, failures) in enumerate(counts, 1):
        for status in [0] * normal + [1] * failures:
            rows.append((len(rows), period, status, *(5.0 * status + draw.random() for _ in S.MODEL_FEATURES)))
    return rows


def test_each_period_is_tested_on_the_past(spark):
    schema = "row_index long, period int, status int, " + ", ".join(f"`{c}` double" for c in S.MODEL_FEATURES)
    # No failures before 2; more failures than normal rows before 3; 5 has no failure.
    rows = _rows([(10, 0), (5, 20), (30, 4), (20, 6), (7, 0)])
    got = {r.period: r for r in walk_forward(spark.createDataFrame(rows, schema), "period", "gaussian_nb", None, ["row_index"])
           .collect()}
    assert {p: (r.n_train, r.n_test, r.failures) for p, r in got.items()} == {4: (48, 26, 6), 5: (60, 7, 0)}
    assert (got[4].accuracy, got[4].failure_precision, got[4].failure_recall) == (1.0, 1.0, 1.0)
    assert (got[5].accuracy, got[5].failure_precision, got[5].failure_recall) == (1.0, 0.0, 0.0)


def test_later_labels_do_not_reach_the_model(spark):
    schema = "row_index long, period int, status int, " + ", ".join(f"`{c}` double" for c in S.MODEL_FEATURES)
    rows = _rows([(40, 20), (30, 10)])
    turned = [r if r[1] == 1 else (r[0], r[1], 1 - r[2], *r[3:]) for r in rows]
    result = walk_forward(spark.createDataFrame(turned, schema), "period", "gaussian_nb", None, ["row_index"]).first()
    assert (result.n_train, result.accuracy, result.failure_recall) == (40, 0.0, 0.0)


def test_nothing_to_test(spark):
    schema = "row_index long, period int, status int, " + ", ".join(f"`{c}` double" for c in S.MODEL_FEATURES)
    result = walk_forward(spark.createDataFrame(_rows([(9, 0), (9, 1)]), schema), "period", "gaussian_nb", None, ["row_index"])
    assert result.count() == 0 and result.columns[:4] == ["period", "n_train", "n_test", "failures"]
