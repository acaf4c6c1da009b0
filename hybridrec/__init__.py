"""hybridrec: a Spark-native hybrid product recommender.

The package turns a raw marketplace review feed into clean, split training
data, builds the product catalogue and interaction table, and ranks products
for users with three signals: text-vector similarity (content), a
neighbourhood model over user factor vectors (collaborative), and an additive
embedding model (neural), blended by fixed weights.

Every operator is a function from DataFrames to DataFrames that answers for
all users or anchors in one Spark plan.

Layout:

* ``functions``  column expressions (hashing, parsing, vector maths, ranking)
* ``sources``    readers and writers for the feed, model tables and reports
* ``operators``  the relational building blocks (cleaning, splits, catalogue,
                 similarity search, collaborative, neural, candidates, re-ranking)
* ``plans``      whole jobs composed from operators (prepare, hybrid, batch jobs)
* ``streaming``  Structured Streaming jobs with checkpointed, idempotent merges
"""

__version__ = "0.1.0"
