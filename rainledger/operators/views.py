"""Named views of the archive, for those who would rather ask in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rainledger.operators import yearly

ELEMENT_YEARLY_MEANS_SQL = """
SELECT station, element, yy,
       count(*) AS n_rows, count(value) AS n_values, avg(value) AS avg_value
FROM dated_observations
GROUP BY station, element, yy
"""


def register_views(observations: DataFrame, **others: DataFrame) -> list[str]:
    """Create temporary views in the session and return their names.

    They are ``dated_observations`` (every report with its year), ``precipitation`` and
    ``yearly_means``, plus one for each keyword.
    """
    views = {
        "dated_observations": yearly.with_year(observations),
        "precipitation": yearly.select_precipitation(observations),
        "yearly_means": yearly.compute_yearly_means(observations),
        **others,
    }
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    return list(views)
