"""Matrix products of two tables, partitioned into tiles of bounded size.

As a join and an aggregation, training would produce a row for every pair of a user's ratings, and scoring
one for every rating and neighbouring movie. Instead, Spark shuffles only the inputs into tiles,
a small NumPy kernel computes each tile's partial sums, and Spark merges them.

Terminology:

* A *shard* is a hash partition of the users. A popular movie's ratings are spread across all shards.
* A *block* (in training) or a *stripe* (in scoring) is a hash partition of the movies.
  The work for a user with many ratings is spread across all of them.
* A *tile* is the input to one kernel call: a shard with two blocks, or a shard with one stripe.
* A *slice* is a subset of a shard's users. A large shard is scored against its stripe one slice at a time.
"""
