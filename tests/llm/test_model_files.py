"""Test that models are unchanged by a save/load round trip."""

import numpy as np

from shelfmill.llm import inputs, model_files
from shelfmill.llm.language_model import LanguageModel
from shelfmill.scratch import temporary_scratch
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows


def test_array_round_trip_preserves_values_dtype_and_shape(spark):
    arrays = {
        "matrix": np.eye(3, dtype=np.float32),
        "empty": np.zeros((0, 16)),
        "number": np.array(2**62 + 1),
    }
    restored = model_files.rows_to_arrays(model_files.arrays_to_rows(spark, **arrays))
    assert restored.keys() == arrays.keys()
    for name, array in arrays.items():
        np.testing.assert_array_equal(restored[name], array, strict=True)


def test_saved_language_model_loads_after_scratch_cleanup(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_ROWS)
    path = f"{tmp_path}/model"
    with temporary_scratch():
        model = LanguageModel.fit(
            documents(spark, EDGE_CASE_ROWS[::2]), inputs.load_subword_model()
        )
        expected = model.score(docs).collect()
        model.save(spark, path)
    assert_same_rows(
        LanguageModel.load(spark, path).score(docs, common_words=50), expected
    )
