"""marketlens: equity-market analytics as composable Spark DataFrame functions.

Every operator takes and returns DataFrames (or Columns) so the same code
screens ten symbols or a whole market.  Modules:

- ``sources``   readers and parsers for landed data (bars, payloads, pages, CSV)
- ``functions`` Column -> Column helpers (text parsing, labels, safe ratios)
- ``operators`` DataFrame -> DataFrame analytics (indicators, scores, ratios)
- ``streaming`` Structured Streaming jobs (close updates, tick VWAP)
- ``plans``     end-to-end jobs that read a folder of tables and run a flow
"""

__version__ = "0.1.0"
