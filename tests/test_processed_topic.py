"""The processed topic holds one message per valid raw message, whatever arrives when."""

import glob
import os
import shutil
import tempfile

import numpy as np
import pytest

from conftest import data_root, rows_of
from test_messages import _accepted, reference_messages
from pedalgrid import jobs

BANDS = [(0.6, "high", "여유", "🟩"), (0.3, "medium", "보통", "🟨"), (0.1, "low", "부족", "🟧"), (-1e9, "critical", "거의 불가능", "🟥")]


def expected(spark, tables):
    raw = reference_messages(spark, tables)
    for position, (station, bikes, racks, at, _) in _accepted(raw).items():
        ratio = bikes / racks if racks > 0 else 0.0
        yield (*position, station, raw[position][2], bikes, racks, round(ratio, 9), *next(b[1:] for b in BANDS if ratio >= b[0]), at)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_one_processed_message_each(spark, dataset):
    tables = f"{data_root()}/{dataset}"
    assert sorted(rows_of(jobs.processed_topic_stream(spark, tables)), key=repr) == sorted(expected(spark, tables), key=repr)
