"""Full load: run raw, bronze, silver and gold in sequence, each reading the previous layer's stored output."""

import logging

from tillhouse.plans.bronze import refresh_bronze
from tillhouse.plans.gold import refresh_gold
from tillhouse.plans.raw import land_all_files
from tillhouse.plans.silver import refresh_silver
from tillhouse.sources.lake import Lake
from tillhouse.sources.storage import Location

logger = logging.getLogger(__name__)


def refresh_lake(
    lake: Lake, source: str, resume: bool = False, strict: bool = False
) -> dict[str, int]:
    """Rebuild every layer from a source folder. A failed task prevents downstream tasks from running.

    A task is checkpointed as finished only after all its tables are written. With ``resume``, tasks
    completed by the previous load are skipped and the rest are rerun from the start. With
    ``strict``, an unparseable value fails the silver task instead of becoming null.

    Returns a mapping from each task to the 1-based attempt in which it finished.
    """
    tasks = {
        "raw": lambda: land_all_files(lake, source),
        "bronze": lambda: refresh_bronze(lake),
        "silver": lambda: refresh_silver(lake, strict),
        "gold": lambda: refresh_gold(lake),
    }
    checkpoint = Location(lake.spark, lake.control_path("refresh.json"))
    progress = (resume and checkpoint.read_json()) or {"attempt": 0, "finished": {}}
    progress["attempt"] += 1
    checkpoint.write_json(progress)

    for name, task in tasks.items():
        if name in progress["finished"]:
            logger.info("%s: finished earlier, skipped", name)
            continue
        task()
        progress["finished"][name] = progress["attempt"]
        checkpoint.write_json(progress)
        logger.info("%s: finished", name)
    return progress["finished"]
