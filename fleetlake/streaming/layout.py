"""Where one environment keeps its landing files, tables, tracked schema and
stream checkpoints.  Everything lives under one root, so environments (dev,
test, prod) never share state.  An environment with a ``database`` also has its
four tables there by name."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Environment:
    root: str
    database: str | None = None

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def landing(self) -> str:
        return self._p("landing")

    @property
    def tracked_schema(self) -> str:
        return self._p("_schemas", "landing")

    @property
    def bronze(self) -> str:
        return self._p("tables", "bronze_pings")

    @property
    def silver(self) -> str:
        return self._p("tables", "silver_pings")

    @property
    def quarantine(self) -> str:
        return self._p("tables", "ping_quarantine")

    @property
    def silver_batches(self) -> str:
        return self._p("tables", "silver_batch_counts")

    @property
    def gold(self) -> str:
        return self._p("tables", "gold_truck_positions")

    @property
    def gold_changes(self) -> str:
        return self._p("tables", "gold_position_changes")

    @property
    def gold_batches(self) -> str:
        return self._p("tables", "gold_batch_counts")

    @property
    def dimension(self) -> str:
        return self._p("tables", "truck_details")

    @property
    def dimension_rejects(self) -> str:
        return self._p("tables", "truck_details_rejects")

    @property
    def run_log(self) -> str:
        return self._p("tables", "stage_runs")

    def checkpoint(self, stage: str) -> str:
        return self._p("_checkpoints", stage)
