"""Declarative description of a hub/link/satellite model.

A model is plain data: which column of a keyed feed carries each hub's
business key and hash key, which hub keys make up each link, and which
attributes and hash diff each satellite stores.  The generic loaders in
``vaultkit.operators.vault`` read these specs and hold no column names of
their own, so the narrow and wide retail models are two instances of the
same code.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Audit columns carried by every vault row.
LOAD_DATE = "load_date"
LOAD_END_DATE = "load_end_date"
RECORD_SOURCE = "record_source"
HASH_DIFF = "hash_diff"

# Length of a lowercase hex MD5 digest.
HASH_LENGTH = 32


@dataclass(frozen=True)
class Hub:
    name: str
    key: str  # hash key column, stored and in the keyed feed
    business_key: str  # stored business key column
    source: str  # keyed-feed column holding the business key text
    max_length: int


@dataclass(frozen=True)
class Link:
    name: str
    key: str  # link hash key column
    parents: tuple[str, ...]  # hub key columns, in hashing order
    extra: tuple[str, ...] = ()  # further stored columns, such as a line number
    per_row: bool = False  # one link row per feed row (no grouping needed)
    stored_order: tuple[str, ...] = ()  # stored order of parent and extra columns, if not hashing order

    @property
    def stored_columns(self) -> list[str]:
        return list(self.stored_order or (*self.parents, *self.extra))


@dataclass(frozen=True)
class Satellite:
    name: str
    parent: str  # name of the hub or link it hangs on
    key: str  # parent key column
    hash_diff: str  # keyed-feed column holding the hash diff
    attributes: tuple[tuple[str, str], ...]  # (stored column, keyed-feed column)
    types: dict[str, str] = field(default_factory=dict)  # stored column -> Spark SQL type
    max_lengths: dict[str, int] = field(default_factory=dict)
    order_by: tuple[str, ...] = ()  # feed columns that pick the stored spelling, in order

    @property
    def stored_attributes(self) -> list[str]:
        return [name for name, _ in self.attributes]

    @property
    def order_sources(self) -> list[str]:
        """Feed columns whose tuple picks the stored spelling, without repeats."""
        seen: list[str] = list(self.order_by)
        for _, src in self.attributes:
            if src not in seen:
                seen.append(src)
        return seen


@dataclass(frozen=True)
class Model:
    name: str
    hubs: tuple[Hub, ...]
    links: tuple[Link, ...]
    satellites: tuple[Satellite, ...]
    max_lengths: dict[str, int] = field(default_factory=dict)  # limits shared by all tables

    def table_names(self) -> list[str]:
        return [h.name for h in self.hubs] + [lk.name for lk in self.links] + [s.name for s in self.satellites]

    def hub(self, name: str) -> Hub:
        return next(h for h in self.hubs if h.name == name)

    def link(self, name: str) -> Link:
        return next(lk for lk in self.links if lk.name == name)

    def satellite(self, name: str) -> Satellite:
        return next(s for s in self.satellites if s.name == name)

    def spec(self, name: str) -> Hub | Link | Satellite:
        for spec in (*self.hubs, *self.links, *self.satellites):
            if spec.name == name:
                return spec
        raise KeyError(name)

    def with_satellite(self, sat: Satellite) -> "Model":
        """A new model with one more satellite; existing specs are untouched."""
        if any(s.name == sat.name for s in self.satellites):
            raise ValueError(f"satellite {sat.name} already exists")
        if sat.parent not in [h.name for h in self.hubs] + [lk.name for lk in self.links]:
            raise ValueError(f"satellite {sat.name} hangs on unknown parent {sat.parent}")
        return replace(self, satellites=(*self.satellites, sat))
