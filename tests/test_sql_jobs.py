"""Batch and streaming jobs equal their reference SQL on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from hatelens.plans import corpus, dictionaries, evaluation, features, records, text
from hatelens.streaming import chat as chat_streams
from hatelens.streaming import incidents
from hatelens.streaming import records as record_streams
from tests.compare import assert_same
from tests.conftest import data_root

MODULES = [corpus, dictionaries, text, features, evaluation, records, record_streams, chat_streams, incidents]


def jobs_with_sql():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, name), id=f"{mod.__name__.rsplit('.', 1)[-1]}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", jobs_with_sql())
def test_job_matches_sql(spark, folder, job, sql):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    assert_same(job(spark, path), path, sql)
