"""Reusable DataFrame operators."""

from profitlens.operators.joins import spread_if_narrow
from profitlens.operators.keys import dense_key, with_dense_key
from profitlens.operators.workspace import checkpoint_root, materialize, new_work_dir, release_work_dirs

__all__ = [
    "spread_if_narrow", "dense_key", "with_dense_key", "checkpoint_root",
    "materialize", "new_work_dir", "release_work_dirs",
]
