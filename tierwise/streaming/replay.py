"""Replay a stored extract through a streaming job to test it, including restarts, on real data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tierwise.sources.extracts import Extracts
from tierwise.sources.scratch import ScratchFolder, scratch_scope
from tierwise.streaming.job import StreamJob


def replay_extract(
    job: StreamJob, extracts: Extracts, deliveries: int = 3
) -> DataFrame:
    """Replay the job's Parquet extract in ``deliveries`` chunks and return the job's output.

    Rows arrive in order of their index within each file. The job stops after each chunk and
    resumes from its checkpoint for the next.
    """
    source_df = extracts[job.source].withColumn("position", col("_metadata.row_index"))
    max_position = source_df.agg(F.max("position")).first()[0]
    with scratch_scope():
        folder = ScratchFolder(job.spark)
        if max_position is None:
            extracts[job.source].write.parquet(f"{folder.path}/waiting/delivery=0")
        else:
            chunk_col = floor(col("position") * deliveries / (max_position + 1))
            chunked_df = source_df.withColumn("delivery", chunk_col).drop("position")
            chunked_df.write.parquet(f"{folder.path}/waiting", partitionBy="delivery")

        for chunk_id in range(deliveries):
            if folder.has(staged_path := f"waiting/delivery={chunk_id}"):
                folder.rename(staged_path, f"arrived/{chunk_id}")
                job.start(
                    job.read_source(f"{folder.path}/arrived/*")
                ).awaitTermination()
    job.compact()
    return job.read()
