"""Test that splitting batches does not change results and that executors do not need the package installed."""

import os
import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa

import tallyard
from tallyard.llm import execution
from tallyard.llm.arrays import list_sums, pack, ranges, unpack
from tallyard.llm.text_features import text_features
from tallyard.llm.texts import word_hashes
from tests.llm.corpus import EDGE_CASE_TEXTS

SUBPROCESS_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from tallyard.llm.quality import FEATURES, Ranker, F, np
from tallyard.session import build_session

spark = build_session("local[1]", {"spark.checkpoint.dir": "shared"})
print(spark.range(1).select(Ranker(*np.zeros((3, len(FEATURES)))).strength(F.lit("text"))).first()[0])
"""


def test_list_helpers_handle_empty_lists():
    values = np.arange(1, 6)
    offsets = np.array([0, 0, 2, 2, 5, 5])
    assert list_sums(values, offsets).tolist() == [0, 3, 0, 12, 0]
    assert ranges(np.array([7, 3, 0]), np.array([2, 0, 1])).tolist() == [7, 8, 0]
    assert [part.tolist() for part in unpack(pack(values, offsets)[2:], np.int64)] == [
        [3, 4, 5],
        [0, 0, 3, 3],
    ]


def test_split_batches_respects_size_limit_and_preserves_results(monkeypatch):
    monkeypatch.setattr(execution, "SLICE_BYTES", 100)
    texts = pa.array(EDGE_CASE_TEXTS[1:] * 3)
    batches = list(execution._split_batches([texts, texts[:0]]))
    assert all(len(batch) == 1 or 0 < batch.nbytes <= 100 for batch in batches)
    assert np.array_equal(
        np.concatenate([word_hashes(batch)[0] for batch in batches]),
        word_hashes(texts)[0],
    )
    assert np.array_equal(
        np.concatenate([text_features(batch) for batch in batches]),
        text_features(texts),
    )


def test_package_is_shipped_to_workers_that_cannot_import_it(tmp_path):
    command = [
        sys.executable,
        "-c",
        SUBPROCESS_SCRIPT,
        str(Path(tallyard.__file__).parents[1]),
    ]
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": ""},
        capture_output=True,
        timeout=300,
    )
    assert result.stdout.strip() == b"0.0", result.stderr[-2000:]
