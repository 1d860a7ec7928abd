"""Sources and sinks: key-set folders, batch commits, run listings and SQL databases."""
from keystep.sources.paths import checkpoint_root, path_exists, refuse_existing, scratch_path

__all__ = [
    "checkpoint_root",
    "path_exists",
    "refuse_existing",
    "scratch_path",
]
