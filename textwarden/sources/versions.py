"""Version folders of a keyed table. All table metadata is encoded in the folder names.

``v00000007-5120b-changes`` is the seventh write, an upsert whose keys total 5,120 bytes. A folder
that only compacts earlier writes reuses the number of the last one. An ``unranked`` prefix on the
kind means the rows were written without the table's sequence columns.
"""

import re
from collections.abc import Iterable
from enum import StrEnum
from typing import NamedTuple


class VersionKind(StrEnum):
    """The type of a version. For equal version numbers, later kinds supersede earlier ones."""

    SNAPSHOT = "snapshot"  # a full overwrite of the table
    CHANGES = "changes"  # the rows of one upsert
    FOLDED = "folded"  # merged change sets, starting at the version number in the name's suffix
    COMPACTED = "compacted"  # the full table state as of this version number


# The kinds that contain new rows. Streams skip the others.
WRITE_KINDS = (VersionKind.SNAPSHOT, VersionKind.CHANGES)
WRITES_GLOB = f"v*-{{{','.join(WRITE_KINDS)}}}"

_VERSION_NAME_PATTERN = re.compile(
    rf"v(\d+)-(\d+)b-(unranked-)?({'|'.join(VersionKind)})(\d*)"
)


class Version(NamedTuple):
    """A table version, stored as a folder of Parquet files."""

    number: int
    kind: VersionKind
    since: int = 0
    key_bytes: int = 0
    unranked: bool = False

    @property
    def name(self) -> str:
        """The folder name for this version."""
        kind = f"unranked-{self.kind}" if self.unranked else self.kind
        return f"v{self.number:08d}-{self.key_bytes}b-{kind}{self.since or ''}"


def _parse_and_sort_versions(names: Iterable[str]) -> list[Version]:
    match_groups = (
        match.groups() for match in map(_VERSION_NAME_PATTERN.fullmatch, names) if match
    )
    versions = (
        Version(
            int(number),
            VersionKind(kind),
            int(since or 0),
            int(key_bytes),
            bool(unranked),
        )
        for number, key_bytes, unranked, kind, since in match_groups
    )
    return sorted(
        versions, key=lambda v: (v.number, list(VersionKind).index(v.kind), -v.since)
    )


class VersionListing:
    """A table's versions, split into the current snapshot, its change sets and superseded versions."""

    def __init__(self, names: Iterable[str]):
        self._all = _parse_and_sort_versions(names)
        self.last_number = self._all[-1].number if self._all else 0
        self.snapshot: Version | None = None
        self.change_sets: list[Version] = []
        for version in self._all:
            if version.kind in (VersionKind.SNAPSHOT, VersionKind.COMPACTED):
                self.snapshot, self.change_sets = version, []
            else:
                start_number = version.since or version.number
                self.change_sets = [
                    v for v in self.change_sets if v.number < start_number
                ] + [version]

    @property
    def current(self) -> list[Version]:
        """The snapshot and its change sets, or an empty list if the table doesn't exist yet."""
        return [self.snapshot, *self.change_sets] if self.snapshot else []

    def writes_after(self, number: int) -> list[Version]:
        """Return the versions after ``number`` that wrote new rows, even if since compacted."""
        return [v for v in self._all if v.kind in WRITE_KINDS and v.number > number]

    def superseded(self) -> list[Version]:
        """Return the versions that the current table state no longer depends on."""
        return [v for v in self._all if v not in self.current]

    def worth_folding(self) -> list[Version]:
        """Select change sets to merge, starting at the first no larger than all later ones combined.

        This limits write amplification: a large set is rewritten only when merging doubles its size.
        """
        candidates = self.change_sets
        while len(candidates) > 2 and candidates[0].key_bytes > sum(
            v.key_bytes for v in candidates[1:]
        ):
            candidates = candidates[1:]
        return candidates
