"""Run a layer's table loads concurrently, with retries."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from time import sleep

from tillhouse.session import run_concurrently
from tillhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Retries:
    """Maximum number of retries for a failed table load, and the delay before each retry."""

    times: int = 2
    wait_seconds: float = 300


NO_RETRIES = Retries(times=0)


def load_tables(
    warehouse: Warehouse,
    table_names: Iterable[str],
    load: Callable[[str], object],
    retries: Retries = NO_RETRIES,
) -> None:
    """Call `load` for each table concurrently, skipping tables that already have the current batch."""
    run_concurrently(
        warehouse.spark,
        (
            partial(_load_with_retries, warehouse, name, load, retries)
            for name in table_names
        ),
    )


def _load_with_retries(
    warehouse: Warehouse, name: str, load: Callable[[str], object], retries: Retries
) -> None:
    for retries_left in range(retries.times, -1, -1):
        if warehouse.table(name).holds_batch():
            logger.info("%s: already loaded in this run", name)
            return
        try:
            load(name)
            return
        except Exception as error:
            if not retries_left:
                raise
            logger.warning(
                "%s: retrying in %g s after: %s", name, retries.wait_seconds, error
            )
            sleep(retries.wait_seconds)
