"""feedstats: Spark jobs for a feed of social-media posts.

The package deduplicates, routes, encodes and decodes JSON posts, archives them to
tables, and computes per-community averages, counts, rankings and maxima, over all
time or in watermarked tumbling windows. The same DataFrame operators serve batch
and Structured Streaming jobs.

Layout:
    functions/  column-level helpers: JSON payload codec, clocks and ISO stamps
    operators/  DataFrame -> DataFrame building blocks (posts, stats, windows,
                history, checks, ranking)
    sources/    reading and writing topics, line feeds, archive tables and databases
    streaming/  Structured Streaming jobs: archiving, snapshots, window updates,
                dedup, fan-out, publishing
    plans/      complete jobs over a folder of tables, one function per job
"""

from feedstats.session import configure, work_dir

__all__ = ["configure", "work_dir"]
