"""The library and its tests stand alone: nothing imports the entry file or the checks folder."""

from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]


def test_every_sql_statement_belongs_to_a_query_function():
    import adpulse.plans as plans
    from adpulse.plans import adlog, audiences, bids, campaigns, ctr, features, fraud, models, reports, requests, streams
    modules = [adlog, audiences, bids, campaigns, ctr, features, fraud, models, reports, requests, streams]
    functions = {name for m in modules for name in dir(m) if callable(getattr(m, name))}
    for name in plans.statement_names():
        assert name in functions, name
