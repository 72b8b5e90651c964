"""Pipeline configuration: feed and table locations, merge keys and quality gate modes."""

from __future__ import annotations

import tomllib
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from enum import StrEnum
from pathlib import Path
from typing import Any

from claimloom.schemas import FEED_ID_COLUMNS, FEED_SCHEMAS, LAYER_SCHEMAS
from claimloom.sources.feeds import FeedSource

# Store directories: one per layer, plus quality reports, rejected rows and job state.
STORAGE_AREAS = (*LAYER_SCHEMAS, "quality", "rejected", "system")


class QualityGateMode(StrEnum):
    """How data quality checks are enforced after a layer is written."""

    STRICT = "strict"
    REPORT = "report"
    OFF = "off"


class WriteMode(StrEnum):
    """How a full refresh handles an existing table."""

    OVERWRITE = "overwrite"
    APPEND = "append"
    IGNORE = "ignore"
    ERROR = "error"


@dataclass(frozen=True)
class Settings:
    """Configuration for a single store.

    Attributes:
        root: Root directory or Hadoop URI of the store.
        feeds: Source files for bronze ingestion, by feed.
        paths: Path overrides by storage area. Defaults to `<root>/<area>`.
        formats: Spark file format by layer. Defaults to Parquet.
        merge_keys: Columns that identify a bronze row, by feed. Defaults to the feed's ID column.
        incremental: Merge deliveries and recompute only the affected data. If false, every run is a full refresh.
        write_mode: Whether a full refresh overwrites an existing table, appends to it, skips it or fails.
        gate: Whether quality checks fail the run, are only reported, or are skipped.
        hold_back: Compute gold only from claims that pass the silver checks, and quarantine the rest until corrected.
        pipeline_name: The name under which runs are recorded.
        read_only: Tables that must not change. A run stops when it reaches one, and can be resumed later.
        spark: Spark settings for a session started from the command line.
    """

    root: str
    feeds: Mapping[str, FeedSource] = field(default_factory=dict)
    paths: Mapping[str, str] = field(default_factory=dict)
    formats: Mapping[str, str] = field(default_factory=dict)
    merge_keys: Mapping[str, Sequence[str]] = field(default_factory=dict)
    incremental: bool = True
    gate: QualityGateMode = QualityGateMode.STRICT
    read_only: Collection[str] = ()
    spark: Mapping[str, Any] = field(default_factory=dict)
    write_mode: WriteMode = WriteMode.OVERWRITE
    hold_back: bool = False
    pipeline_name: str = "claimloom"

    def __post_init__(self) -> None:
        _validate_names(
            "gate mode", [self.gate], [mode.value for mode in QualityGateMode]
        )
        _validate_names(
            "write mode", [self.write_mode], [mode.value for mode in WriteMode]
        )
        _validate_names("feed", [*self.feeds, *self.merge_keys], FEED_SCHEMAS)
        _validate_names("area", self.paths, STORAGE_AREAS)
        _validate_names("layer", self.formats, LAYER_SCHEMAS)
        _validate_names(
            "table",
            self.read_only,
            [name for tables in LAYER_SCHEMAS.values() for name in tables],
        )
        if not self.incremental and any(
            source.new_files_only for source in self.feeds.values()
        ):
            raise ValueError(
                "A store that is rebuilt on every run cannot read only the new files of a feed"
            )
        if self.incremental and self.write_mode != WriteMode.OVERWRITE:
            raise ValueError(
                "A write mode applies only to a store that is not incremental"
            )
        if self.hold_back and self.gate == QualityGateMode.STRICT:
            raise ValueError(
                "A strict gate stops the load at the claims that were to be held back"
            )
        for feed, keys in self.merge_keys.items():
            _validate_names(f"column of {feed}", keys, FEED_SCHEMAS[feed].names)
            if FEED_ID_COLUMNS[feed] not in keys:
                raise ValueError(
                    f"The merge keys of {feed} must include {FEED_ID_COLUMNS[feed]}"
                )

    @classmethod
    def load(cls, path: str | Path) -> Settings:
        """Read settings from a TOML file whose keys are the attributes of this class."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        feeds = {
            name: FeedSource(**source)
            for name, source in config.pop("feeds", {}).items()
        }
        return cls(feeds=feeds, **config)

    def folder(self, area: str) -> str:
        """Return the directory of a layer or other storage area."""
        return self.paths.get(area, f"{self.root}/{area}")

    def keys(self, feed: str) -> list[str]:
        """Return the merge key columns for a feed."""
        return list(self.merge_keys.get(feed, [FEED_ID_COLUMNS[feed]]))


def _validate_names(
    kind: str, names: Collection[str], valid_names: Collection[str]
) -> None:
    for name in names:
        if name not in valid_names:
            raise ValueError(
                f"Unknown {kind} {name!r}; choose from {list(valid_names)}"
            )
