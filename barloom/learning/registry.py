"""Model registry that stores fitted models in the warehouse as versioned JSON documents."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from barloom.sources.files import DocumentLog
from barloom.sources.warehouse import Warehouse


def _open_version_log(warehouse: Warehouse, name: str) -> DocumentLog:
    return DocumentLog(warehouse.spark, f"{warehouse.root}/models/{name}")


def save_model(
    warehouse: Warehouse,
    name: str,
    model: Mapping[str, Any],
    metrics: Mapping[str, Any],
) -> None:
    """Save a model's parameters and metrics as a new version."""
    version_log = _open_version_log(warehouse, name)
    version_log.write(
        version_log.last_number() + 1, {"model": model, "metrics": metrics}
    )


def load_model(warehouse: Warehouse, name: str) -> dict[str, Any]:
    """Load the latest version of a model, with its parameters under 'model' and its metrics under 'metrics'."""
    version_log = _open_version_log(warehouse, name)
    if not (latest_version := version_log.last_number()):
        raise FileNotFoundError(f"no model {name!r} has been saved in {warehouse.root}")
    return version_log.read(latest_version)
