"""Brute-force reference implementations used to validate the Spark graph algorithms."""

from collections import defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq

from castgraph.defaults import ORIGIN_NAME


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


class Catalogue:
    """In-memory catalogue loaded from a directory of Parquet tables."""

    def __init__(self, data_dir: str) -> None:
        self.people = {row["person_id"]: row for row in read_rows(data_dir, "people")}
        self.origin = min(
            p for p, row in self.people.items() if row["person_name"] == ORIGIN_NAME
        )
        self.anchors = {row["person_id"] for row in read_rows(data_dir, "anchors")}
        self.casts: dict[str, dict[int, int]] = defaultdict(dict)
        self.years: dict[str, int] = {}
        for row in sorted(
            read_rows(data_dir, "appearances"), key=lambda row: row["credit_id"]
        ):
            person = row["person_id"]
            title = row["title"]
            year = row["release_year"]
            if person is not None and title is not None:
                self.casts[title].setdefault(person, row["credit_id"])
                if year is not None:
                    self.years[title] = min(year, self.years.get(title, year))
        self.links = self.links_of(self.casts)

    def titles_of_years(self, start_year: int, end_year: int) -> list[str]:
        return [
            title
            for title, year in self.years.items()
            if start_year <= year <= end_year
        ]

    def links_of(self, titles) -> dict[int, dict[int, int]]:
        """Build an adjacency map weighted by how many of the given titles each pair shares."""
        links: dict[int, dict[int, int]] = defaultdict(dict)
        for title in titles:
            for a, b in combinations(self.casts[title], 2):
                links[a][b] = links[b][a] = links[a].get(b, 0) + 1
        return dict(links)

    def distances(
        self, source: int, max_depth: int | None = None, without: int | None = None
    ) -> dict:
        distances, queue = {source: 0}, [source]
        for person in queue:
            if distances[person] != max_depth:
                for neighbor in self.links.get(person, ()):
                    if neighbor not in distances and neighbor != without:
                        distances[neighbor] = distances[person] + 1
                        queue.append(neighbor)
        return distances

    def chain_counts(self, source: int, without: int | None = None) -> dict[int, int]:
        """Count the shortest paths to each person, up to six hops, that avoid ``without``."""
        distances = self.distances(source, 6)
        counts = {source: 1}
        for person in list(distances)[1:]:
            predecessors = (
                p
                for p in self.links[person]
                if distances.get(p) == distances[person] - 1
            )
            counts[person] = (
                0 if person == without else sum(counts[p] for p in predecessors)
            )
        return counts

    def adjacency(self) -> np.ndarray:
        """Return the adjacency matrix, with rows and columns in the order of ``links``."""
        return np.array(
            [[b in self.links[a] for b in self.links] for a in self.links], dtype=float
        )

    def modularity(self, community: dict[int, int]) -> float:
        edge_labels = [
            (community[a], community[b]) for a in self.links for b in self.links[a]
        ]
        _, volumes = np.unique([src for src, _ in edge_labels], return_counts=True)
        return np.mean([src == dst for src, dst in edge_labels]) - np.sum(
            (volumes / len(edge_labels)) ** 2
        )


@cache
def catalogue(data_dir: str) -> Catalogue:
    return Catalogue(data_dir)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]
