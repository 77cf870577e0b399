"""DataFrame-to-DataFrame building blocks.

``records`` (split, project, validate, filter, key, map entries),
``aggregates`` (counts, sums, means, grouped lists, folds), ``setops``
(branching and union), ``observe`` (metrics observed while data passes) and
``custom`` (user row functions, row generators and mergeable aggregates).
"""
