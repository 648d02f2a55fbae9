"""propensity: Spark jobs that predict which registered teachers go on to engage.

The library reads raw registry exports, keeps the latest version of every
record, rolls school and student registrations up to one row per teacher,
derives calendar, completeness and per-state features, prepares reproducible
stratified datasets and trains, compares, tunes and evaluates binary
classifiers with Spark SQL and MLlib.

Subpackages:

* ``sources``   - declared schemas, export-file parsing, versioned table store.
* ``functions`` - Column-level helpers (date parsing, bins, text keys).
* ``operators`` - DataFrame -> DataFrame building blocks and estimators.
* ``plans``     - end-to-end jobs composed from the operators.
* ``streaming`` - Structured Streaming variants of the incremental jobs.
"""

__version__ = "0.1.0"
