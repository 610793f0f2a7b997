"""Sequential change detection on the number of titles that each crawl run finds."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame

SCHEMA = "site string, changed_from timestamp, flagged_at timestamp"


def falling_yields(
    runs: DataFrame, learn: int = 5, allowed_share: float = 0.6, limit: float = 1.5
) -> DataFrame:
    """``site, changed_from, flagged_at``: when a site began to give fewer titles.

    ``runs`` has ``site, run_id, started_at, titles_per_page``.  The first ``learn`` runs
    of a site set what is usual.  Each run then adds to a deficit what it lacks of
    ``allowed_share`` of that, or takes off what it has beyond it.  A drift begins when
    the deficit leaves 0, and is reported if it reaches ``limit`` before it is back at 0.
    So one bad run passes, and a lasting loss is found within a few runs.

    Sites with fewer runs, or with no titles in the first ones, give nothing.  A site's
    runs are looked at in one task; their number grows with time, not with its pages.
    """

    def drifts(site: pd.DataFrame) -> pd.DataFrame:
        site = site.sort_values(["started_at", "run_id"])
        usual = site["titles_per_page"].head(learn).mean()
        found, deficit, begun, flagged = [], 0.0, None, False
        if len(site) >= learn and usual > 0:
            for start, titles in zip(site["started_at"], site["titles_per_page"]):
                before, deficit = deficit, min(limit, max(0.0, deficit + allowed_share - titles / usual))
                if before == 0 < deficit:
                    begun, flagged = start, False
                if deficit >= limit and not flagged:
                    found.append((site["site"].iloc[0], begun, start))
                    flagged = True
        return pd.DataFrame(found, columns=["site", "changed_from", "flagged_at"])

    return runs.groupBy("site").applyInPandas(drifts, SCHEMA)
