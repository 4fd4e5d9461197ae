"""Training data preparation for language models: filtering, deduplication, search, mixing, encoding and sharding.

All operators follow the same conventions. Operators that annotate their input return each row exactly once with all
its columns. An input column with the same name as an output column is overwritten; no other names are reserved.
Empty input produces an empty result with the usual schema. Intermediate tables are written to the session's shared
directory, so losing an executor only requires rerunning its tasks.
"""
