"""Tests that training multiple classifiers avoids redundant reads and data transfer."""

import numpy as np

from tests.support import assert_rows_equal
from wardline.operators.passes import ArrowBlocks
from wardline.plans import classification
from wardline.sources import files, model_store, svmlight


def test_training_files_are_parsed_once_for_all_classifiers(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "train").write_text("".join(f"{i % 2} {i % 2}:1\n" for i in range(12)))
    read_results = []
    original_read = svmlight.read_svmlight

    def spy_read(*args, **kwargs):
        read_results.append(original_read(*args, **kwargs))
        return read_results[-1]

    monkeypatch.setattr(svmlight, "read_svmlight", spy_read)
    paths = {kind: str(tmp_path / kind) for kind in ("svm", "decision_tree")}
    assert_rows_equal(
        classification.train_classifiers(spark, f"{tmp_path}/train", paths, 2),
        [(12, 6)],
    )
    (samples,) = read_results
    for kind, path in paths.items():
        model = model_store.load_classifier(spark, path)
        predictions = model.predict(samples).select("label", "prediction").distinct()
        assert model.kind == kind
        assert_rows_equal(predictions, [(0, 0), (1, 1)])


def test_arrow_blocks_are_stored_compressed(spark):
    def get_checkpoint_bytes() -> int:
        return files.folder_size(spark, spark.conf.get("spark.checkpoint.dir"))[1]

    bytes_before = get_checkpoint_bytes()
    blocks = ArrowBlocks(spark.range(100_000).selectExpr("id % 10 AS digit"))
    assert get_checkpoint_bytes() - bytes_before < 2 * blocks.count
    assert (
        blocks.sum(lambda batch: np.bincount(batch["digit"])).tolist() == [10_000] * 10
    )
