"""Versioned JSON manifests that list the partition directories of a store's tables. The latest version is current."""

import json
from dataclasses import asdict, dataclass, field

from candlemill.errors import ConcurrentWriteError
from candlemill.sources.folder import Folder

# table name -> partition -> path relative to the store's root
TableFolders = dict[str, dict[str, str]]


@dataclass(frozen=True)
class Manifest:
    """A snapshot of a store. Version 0 is the empty store and has no manifest file."""

    period: str
    version: int = 0
    tables: TableFolders = field(default_factory=dict)


def read_latest_manifest(
    folder: Folder, cached: Manifest | None = None
) -> Manifest | None:
    """Return the store's latest manifest, or ``cached`` if nothing newer has been published."""
    name = folder.last_name("_manifests/*.json")
    if name is None or (cached and name == _file_name(cached.version)):
        return cached
    return Manifest(**json.loads(folder.read_text(f"_manifests/{name}")))


def publish(folder: Folder, base: Manifest, changed: TableFolders) -> Manifest:
    """Commit the tables rewritten from ``base``, preserving concurrent commits to other tables."""
    latest = base
    while True:
        conflicts = [
            name for name in changed if latest.tables.get(name) != base.tables.get(name)
        ]
        if conflicts or latest.period != base.period:
            raise ConcurrentWriteError(
                f"another job changed {', '.join(conflicts) or folder.root}; run this one again"
            )
        manifest = Manifest(latest.period, latest.version + 1, latest.tables | changed)
        if folder.publish_text(
            f"_manifests/{_file_name(manifest.version)}", json.dumps(asdict(manifest))
        ):
            return manifest
        latest = read_latest_manifest(folder, latest)


def _file_name(version: int) -> str:
    return f"{version:010d}.json"
