"""panelkit: turn yearly, very wide survey snapshots into clean multi-year panels on Spark.

The library is a set of plain functions from DataFrame to DataFrame:

    landed API replies -> accepted reply per request -> decoded row and cell tables
    -> profiles and type inference -> cleaned snapshots -> multi-year panels
    -> Parquet / CSV publishing and analyses

Sub-packages:

- ``sources``    readers: landed replies, a pluggable REST scan, staged snapshots, storage listings
- ``functions``  column expressions: the number grammar, payload checks, snapshot names
- ``operators``  the transformations: landing, decoding, profiling, cleaning, panels, analyses
- ``sinks``      writers: raw JSON landing, staged Parquet snapshots, Parquet and CSV panels
- ``plans``      whole jobs: collect, transform and publish, yearly refresh
- ``streaming``  Structured Streaming versions of the landing and panel jobs
"""

KEYS = ("GEO_ID", "NAME", "state", "county")
