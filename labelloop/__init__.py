"""Spark jobs for the data side of a self-improving image classifier.

The package scores and routes served predictions, picks what people should
label next, assembles and splits training sets, audits images and labels,
measures drift and serving health, gates and promotes models, and
fingerprints dataset versions.  Every job is a DataFrame plan; the few
numeric steps Spark has no built-in for run inside Arrow-batched tasks.
"""

from labelloop.session import build_session, table, work_dir

__all__ = ["build_session", "table", "work_dir"]
