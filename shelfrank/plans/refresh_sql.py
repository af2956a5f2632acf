"""DuckDB reference query that recomputes the refreshed document frequencies from scratch."""

from shelfrank.plans.steps_sql import bag_of_words_sql, hashed_counts_sql, idf
from shelfrank.streaming.jobs_sql import FEED_CTES

RECOUNTED_BUCKETS = f"""{FEED_CTES},
merged_bags AS {bag_of_words_sql("merged", "id")}
SELECT bucket, coalesce(df, 0) AS df_before, coalesce(recount, 0) AS df_after, {idf("merged", "df_after")} AS idf_after
FROM bucket_df
FULL JOIN (SELECT bucket, count(*) AS recount FROM {hashed_counts_sql("merged_bags", "id", 20_000)} GROUP BY ALL) USING (bucket)
"""
