"""Save and load model sets, together with their feature order and hyperparameters."""

from pyspark.ml import classification, regression
from pyspark.sql import SparkSession

from patronage.concurrency import map_concurrently
from patronage.models.linear import LinearModel
from patronage.models.training import Model, ModelSet, FoldSplit
from patronage.models.trees import ConstantModel, SparkModel
from patronage.sources import files

_MANIFEST_FILE = "manifest.json"


def member_path(model_dir: str, index: int) -> str:
    """Return the path where the model at ``index`` in a model set stores its trees."""
    return files.join_path(model_dir, f"model_{index}")


def save_models(spark: SparkSession, models: ModelSet, model_dir: str) -> None:
    """Save a model set, overwriting any existing one. It cannot be loaded until all its members are written."""

    def save_member(index: int) -> dict:
        split, model = models.members[index]
        return {"split": split, "model": model.save(member_path(model_dir, index))}

    manifest_path = files.join_path(model_dir, _MANIFEST_FILE)
    files.write_json(spark, manifest_path, None)
    members = map_concurrently(spark, save_member, range(len(models.members)))
    files.write_json(
        spark,
        manifest_path,
        {"features": models.features, "settings": models.settings, "members": members},
    )


def _load_model(spark: SparkSession, path: str, kind: str, **state) -> Model:
    if kind == "linear":
        return LinearModel(**state)
    if kind == "constant":
        return ConstantModel(**state)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"the saved model {path} is missing")
    model_class = getattr(regression, state["class"], None) or getattr(
        classification, state["class"]
    )
    return SparkModel(
        model_class.read().session(spark).load(path), state["is_log_odds"]
    )


def _read_manifest(spark: SparkSession, model_dir: str) -> dict:
    manifest = files.read_json(spark, files.join_path(model_dir, _MANIFEST_FILE))
    if manifest is None:
        raise FileNotFoundError(f"no models are saved in {model_dir}")
    return manifest


def load_model_settings(spark: SparkSession, model_dir: str) -> dict | None:
    """Return the hyperparameters that a saved model set was fitted with."""
    return _read_manifest(spark, model_dir)["settings"]


def load_models(spark: SparkSession, model_dir: str) -> ModelSet:
    """Load a model set written by ``save_models``."""
    manifest = _read_manifest(spark, model_dir)

    def load_member(index: int) -> tuple[FoldSplit | None, Model]:
        member = manifest["members"][index]
        split = FoldSplit(*member["split"]) if member["split"] else None
        return split, _load_model(
            spark, member_path(model_dir, index), **member["model"]
        )

    members = map_concurrently(spark, load_member, range(len(manifest["members"])))
    return ModelSet(manifest["features"], members, manifest["settings"])
