"""Helpers for tracking which scratch tables a job materializes and deletes."""

from __future__ import annotations

from pathlib import Path

import pytest

from starcast import scratch


def track_stored_tables(monkeypatch: pytest.MonkeyPatch) -> list[tuple[str, Path]]:
    """Return a list that records the label and path of each scratch table created after this call."""
    created_tables = []
    original_new_folder = scratch.new_folder

    def new_folder_spy(spark, label):
        folder = original_new_folder(spark, label)
        created_tables.append((label, Path(folder.removeprefix("file:"))))
        return folder

    monkeypatch.setattr(scratch, "new_folder", new_folder_spy)
    return created_tables


def labels(tables: list[tuple[str, Path]], only_left: bool = False) -> list[str]:
    """Return the labels of the tracked tables, excluding deleted ones if ``only_left`` is set."""
    return [label for label, folder in tables if not only_left or folder.exists()]
