"""DataFrame-in, DataFrame-out operators.

Modules: ``catalog`` (genres, lookups, paging), ``ordering`` (skew-safe
numbering), ``prepare`` (centring, time split, relevance), ``stats`` (profiles
of ratings and catalog), ``quality`` (defect counts, orphans, lateness, request
checks), ``upsert`` (merges into current tables), ``features`` (text, tokens,
TF-IDF), ``similarity`` (blocked exact top-n by dot product), ``content``
(index, profiles, similar items, content recommendations), ``collaborative``
(ALS), ``ranking`` (min-max blend, per-key top-n), ``baseline`` (bias model)
and ``evaluation`` (RMSE and ranking metrics).
"""
