"""Bookmarks that track which source changes a derived table has already processed."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any, NamedTuple

from awardlens.sources.catalog import NO_PARTITION, SEEN, TABLE, State
from awardlens.sources.versioned import Changes, VersionedTable


class StalePartitions(NamedTuple):
    """Partitions that need a full rebuild (``anew``) or an incremental update (``behind``)."""

    anew: list[int]
    behind: list[int]


@dataclass(frozen=True)
class Bookmark:
    """Tracks the source files and settings used to build each partition of the derived table ``follower``.

    Advancing it in the transaction that writes the derived table ensures every change is applied exactly once.
    """

    source: VersionedTable
    follower: str

    def seen(self) -> State:
        """Return the source state that the derived table last processed."""
        return self.source.catalog.state(SEEN + self.follower)

    def settings(self) -> dict[int, Any]:
        """Return the settings that each partition was built with."""
        saved_settings = self.source.catalog.get(f"settings/{self.follower}", {})
        return {
            int(partition): settings for partition, settings in saved_settings.items()
        }

    def due(self, partitions: Iterable[int], settings: Any = None) -> StalePartitions:
        """Find the stale partitions. An unprocessed, append-only partition is ``behind`` by all of its rows."""
        state = self.source.state()
        processed = self.seen()
        saved_settings = self.settings()
        stale = StalePartitions([], [])
        for partition in partitions:
            current = state.get(partition, NO_PARTITION)
            previous = processed.get(partition, NO_PARTITION)
            if (
                current.lineage != previous.lineage
                or saved_settings.get(partition, settings) != settings
            ):
                stale.anew.append(partition)
            elif current.revision != previous.revision:
                stale.behind.append(partition)
        return stale

    def changed(self) -> list[int]:
        """Return all partitions that were overwritten or modified since they were last processed."""
        stale = self.due(self.source.partitions())
        return sorted(stale.anew + stale.behind)

    def changes(self, partitions: Iterable[int]) -> Changes:
        """Return the rows deleted from and inserted into the partitions since they were last processed."""
        return self.source.changes_since(self.seen(), partitions)

    def settle(self, partitions: Iterable[int], settings: Any) -> None:
        """Record the settings that now apply to the partitions."""
        if updates := dict.fromkeys(partitions, settings):
            self.source.catalog.put(
                f"settings/{self.follower}", self.settings() | updates
            )

    def advance(self, partitions: Iterable[int]) -> None:
        """Mark the partitions as processed."""
        self.source.catalog.update_state(
            SEEN + self.follower, self.source.state(partitions)
        )

    def catch_up(self) -> None:
        """Mark the whole source as processed, and stop tracking partitions that it no longer has."""
        self.source.catalog.put(
            SEEN + self.follower, self.source.catalog.get(TABLE + self.source.name, {})
        )
