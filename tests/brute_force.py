"""Python reference implementations for results SQL cannot express. They share no logic with the library."""

from __future__ import annotations

import csv
import heapq
import io
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping
from dataclasses import dataclass, field
from itertools import count

import numpy as np

from viatica.model import ENTITIES, Entity

MEMBERS = {entity: entity.member_name(2025) for entity in ENTITIES}


@dataclass
class UnpackedArchives:
    """The ingestion status row for each archive, and the loaded and rejected records for each entity."""

    intake: list[tuple] = field(default_factory=list)
    loaded: dict[Entity, list[tuple]] = field(default_factory=lambda: defaultdict(list))
    set_aside: dict[Entity, list[tuple]] = field(
        default_factory=lambda: defaultdict(list)
    )

    @property
    def admitted(self) -> list[int]:
        return [archive_id for archive_id, status, *_ in self.intake if status == "ok"]

    def raw_tables(self, only: int | None = None) -> dict[str, list[dict]]:
        """Return the loaded records as raw input tables, optionally filtered to the archive with ID ``only``."""
        return {
            entity.raw.name: [
                dict(zip(entity.raw_columns, values))
                for archive_id, *values in self.loaded[entity]
                if only in (None, archive_id)
            ]
            for entity in ENTITIES
        }


def unpack_archives(archives: Iterable[dict]) -> UnpackedArchives:
    result, seen = UnpackedArchives(), set()
    for archive_id, content in sorted(
        (row["id_arquivo"], row["conteudo"]) for row in archives
    ):
        status, member_count, texts = _open_archive(content)
        if status == "ok" and content in seen:
            status, texts = "resent", {}
        seen.add(content)
        result.intake.append(
            (
                archive_id,
                status,
                member_count,
                sum(map(len, texts.values())) if texts else None,
            )
        )
        for entity, text in texts.items():
            records = [
                record
                for record in csv.reader(io.StringIO(text, newline=""), delimiter=";")
                if record
            ]
            for record_no, record in enumerate(records[1:], start=1):
                if violation := _first_violation(record, entity):
                    result.set_aside[entity].append(
                        (
                            archive_id,
                            MEMBERS[entity],
                            record_no,
                            len(record),
                            *violation,
                        )
                    )
                else:
                    result.loaded[entity].append((archive_id, *record))
    return result


def _open_archive(content: bytes | None) -> tuple[str, int, dict[Entity, str]]:
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return "unreadable", 0, {}
    member_count = sum(name in zip_file.namelist() for name in MEMBERS.values())
    if member_count < len(MEMBERS):
        return "missing_member", member_count, {}
    try:
        return (
            "ok",
            member_count,
            {
                entity: zip_file.read(name).decode("latin-1")
                for entity, name in MEMBERS.items()
            },
        )
    except (zipfile.BadZipFile, zlib.error):
        return "corrupt_member", member_count, {}


def _first_violation(
    record: list[str], entity: Entity
) -> tuple[str, str | None] | None:
    if len(record) != len(entity.fields):
        return (
            "too_few_fields" if len(record) < len(entity.fields) else "too_many_fields"
        ), None
    return next(
        (
            ("too_long", f.name)
            for f, text in zip(entity.fields, record)
            if len(text) > f.limit
        ),
        None,
    )


def exact_pagerank(
    weights: Mapping[tuple, float], damping: float = 0.85
) -> dict[Hashable, float]:
    """Compute the PageRank stationary distribution by solving the linear system directly."""
    index = {
        node: i for i, node in enumerate({node for edge in weights for node in edge})
    }
    if not index:
        return {}
    transitions = np.zeros((len(index), len(index)))
    for (source, target), weight in weights.items():
        transitions[index[target], index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    ranks = np.linalg.solve(
        np.eye(len(index)) - damping * transitions / transitions.sum(axis=0),
        np.ones(len(index)),
    )
    return dict(zip(index, ranks / ranks.sum()))


def dijkstra(weights: Mapping[tuple, object], start: Hashable) -> dict[Hashable, tuple]:
    """Return the minimum (cost, hops) for each node reachable from ``start``."""
    adjacency = defaultdict(list)
    for (source, target), weight in weights.items():
        adjacency[source].append((target, weight))
    distances, tiebreaker = {}, count()
    queue = [(0, 0, next(tiebreaker), start)]
    while queue:
        cost, hops, _, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = cost, hops
            for target, weight in adjacency[node]:
                heapq.heappush(
                    queue, (cost + weight, hops + 1, next(tiebreaker), target)
                )
    return distances


def merge_overlapping_groups(groups: Iterable[Iterable[Hashable]]) -> set[frozenset]:
    """Merge groups that share a member into connected components."""
    group_by_member: dict[Hashable, frozenset] = {}
    for group in groups:
        merged = frozenset().union(
            *(group_by_member.get(member, {member}) for member in group)
        )
        group_by_member.update(dict.fromkeys(merged, merged))
    return set(group_by_member.values())
