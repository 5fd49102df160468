"""Union of DataFrames from different releases."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordtally.errors import SchemaMismatch
from fjordtally.schema import Release


def union_release_frames(dfs_by_release: Mapping[str, DataFrame]) -> DataFrame:
    """Tag each DataFrame with its ``release_id`` and union them in the latest one's column order.

    Raises ``SchemaMismatch`` if a column's type differs, as a plain union would silently widen it.
    """
    dtypes = {}
    for df in dfs_by_release.values():
        for name, dtype in df.dtypes:
            if dtypes.setdefault(name, dtype) != dtype:
                raise SchemaMismatch(
                    f"Releases disagree on {name}: {dtypes[name]} or {dtype}"
                )
    tagged_dfs = [
        dfs_by_release[release].select(
            F.lit(Release(release).value).alias("release_id"), "*"
        )
        for release in sorted(dfs_by_release, reverse=True)
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
