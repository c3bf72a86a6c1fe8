"""Daily most-mentioned names in news knowledge-graph records, on Spark.

The package is a set of plain DataFrame functions that chain with
``DataFrame.transform``.  It never creates a SparkSession and never collects
data to the driver; every job is declared with the DataFrame API so that
Catalyst prunes columns, pushes filters into the scan and plans partial
aggregation before each shuffle.

Subpackages:

* ``sources``   - readers for the record table, the raw segment files and the
                  source catalog, plus the sinks that write results.
* ``functions`` - column expressions: day keys, number stripping, the two
                  kinds of split, first field, Unicode normal form.
* ``operators`` - DataFrame to DataFrame steps: mention extraction in four
                  modes, counting and ranking, co-mention pairs, graph
                  algorithms, record hygiene and merges.
* ``plans``     - end-to-end jobs built from the operators.
* ``streaming`` - Structured Streaming jobs over arriving segment files.

``newsrank.jobs`` binds every job to a folder of Parquet tables
(``job(spark, tables_dir)``), ``newsrank.building_blocks`` runs single steps
over whole tables, and ``python -m newsrank`` runs a job from the command
line.
"""

from newsrank.schema import RECORD_COLUMNS, RECORD_SCHEMA, SEGMENT_SCHEMA

__all__ = ["RECORD_COLUMNS", "RECORD_SCHEMA", "SEGMENT_SCHEMA"]
