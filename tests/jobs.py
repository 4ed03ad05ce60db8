"""Look up the job function of a query by name across the library's modules."""

from __future__ import annotations

from songlake.analytics import audience, catalog_reports, fact_reports, graph, listening, log_reports, sequences, similarity
from songlake.plans import star, steps
from songlake.streaming import log_stream

MODULES = [star, steps, catalog_reports, fact_reports, log_reports, sequences, graph, listening, similarity, audience, log_stream]


def job(name: str):
    for module in MODULES:
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    raise KeyError(name)
