"""Test that models are unchanged by a save/load round trip."""

import json

import numpy as np
import pytest

from patronage.llm.block_features import NUM_EDGE_TYPES, FEATURES
from patronage.llm.crf import LinearChainCrf
from patronage.llm.extraction import load_extractor, save_extractor
from patronage.llm.language import TrigramLanguageModel
from patronage.llm.ppm import PpmModel
from patronage.operators.columns import create_local_df
from tests.llm.samples import make_documents_df, prose
from tests.support import assert_same_rows


def test_ppm_model_round_trip(spark, tmp_path):
    model = PpmModel.train(make_documents_df(spark, [(1, prose(1, 200))]), order=2)
    with pytest.raises(FileNotFoundError, match="no finished model"):
        PpmModel.load(spark, str(tmp_path))
    model.save(str(tmp_path))
    loaded = PpmModel.load(spark, str(tmp_path))
    assert loaded.order == 2
    assert_same_rows(loaded.nodes, model.nodes)
    assert_same_rows(loaded.contexts, model.contexts)


@pytest.mark.parametrize(
    "labelled", [[("fr", prose(1, 50, "eau oi")), ("de", prose(2, 50, "sch ung"))], []]
)
def test_language_model_round_trip(spark, tmp_path, labelled):
    model = TrigramLanguageModel.train(
        create_local_df(spark, labelled, "lang string, text string")
    )
    model.save(spark, str(tmp_path / "model"))
    loaded = TrigramLanguageModel.load(spark, str(tmp_path / "model"))
    assert loaded.languages == model.languages == sorted(lang for lang, _ in labelled)
    np.testing.assert_array_equal(
        loaded.log_probabilities, model.log_probabilities, strict=True
    )
    np.testing.assert_array_equal(loaded.bars, model.bars, strict=True)


def test_extractor_round_trip(spark, tmp_path):
    rng = np.random.default_rng(1)
    path = tmp_path / "extractor.json"
    model = LinearChainCrf(
        rng.normal(size=len(FEATURES)), rng.normal(size=(NUM_EDGE_TYPES, 2, 2))
    )
    save_extractor(spark, model, str(path))
    loaded = load_extractor(spark, str(path))
    np.testing.assert_array_equal(loaded.weights, model.weights)
    np.testing.assert_array_equal(loaded.transitions, model.transitions)

    outdated = json.loads(path.read_text())
    del outdated["weights"]["in_core"]
    (tmp_path / "outdated.json").write_text(json.dumps(outdated))
    with pytest.raises(ValueError, match="features in_core"):
        load_extractor(spark, str(tmp_path / "outdated.json"))
