"""DuckDB statements that state what some reports return, used to test them.

Each ``<report>.sql`` file reads the landing-zone tables as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL text of one report."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


# Streams whose final result is, by definition, the batch report over the whole table.
SAME_AS_BATCH = {
    "stream_upload_admission": "upload_admission",
    "stream_daily_rollup": "rollup_daily",
    "stream_item_counts": "item_frequency",
    "stream_scaling_metrics": "scaling_metrics",
    "stream_dataset_quality": "dataset_quality_report",
}


def load_all() -> dict[str, str]:
    """Every report's SQL, keyed by report name, streams included."""
    folder = resources.files(__name__)
    statements = {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
    statements.update({stream: statements[batch] for stream, batch in SAME_AS_BATCH.items()})
    return statements
