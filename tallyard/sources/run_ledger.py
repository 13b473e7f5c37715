"""Track completed steps per job and input, so that a restart skips them and never reuses another run's output."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from tallyard.sources.files import ensure_dir, glob_paths
from tallyard.sources.warehouse import Warehouse


class RunLedger:
    """Records a run's completed steps as ``_runs/RUN/STEP/VERSIONS`` markers in the output directory.

    ``run`` must identify both the job and its input, so that a run on different input starts from scratch.
    """

    def __init__(self, warehouse: Warehouse, run: str) -> None:
        self._warehouse = warehouse
        self._folder = f"{warehouse.folder}/_runs/{run}"

    def step(
        self, name: str, tables: Sequence[str], write_tables: Callable[[], object]
    ) -> dict[str, int]:
        """Call ``write_tables`` unless the step is already complete. Return the version it wrote for each table."""
        warehouse = self._warehouse
        step_dir = f"{self._folder}/{name}"
        if markers := glob_paths(warehouse.spark, f"{step_dir}/*"):
            versions = map(int, markers[0].rpartition("/")[2].split("-"))
        else:
            write_tables()
            versions = [max(warehouse.versions(table)) for table in tables]
            ensure_dir(warehouse.spark, f"{step_dir}/{'-'.join(map(str, versions))}")
        return dict(zip(tables, versions))
