"""Exact top-k against a brute-force numpy search, context assembly, and model calls."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest


def brute_force(q: np.ndarray, d: np.ndarray, ids: list[str], texts: list[str], k: int):
    out = {}
    for i, row in enumerate(q @ d.T):
        order = sorted(range(len(ids)), key=lambda j: (-row[j], ids[j], texts[j]))[:k]
        out[i] = [(ids[j], round(float(row[j]), 9)) for j in order]
    return out


def failing_model(prompt, settings):
    if "boom" in prompt:
        raise ValueError("model unavailable")
    return f"reply to {prompt} at {settings['temperature']}"


def test_python_stages_run_where_the_package_is_not_importable(tmp_path):
    """Workers started outside the project (no package on their path) still run the model and encoder stages."""
    import os
    import subprocess
    import sys
    import textwrap

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {root!r})
        from pyspark.sql import SparkSession
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.checkpoint.dir", {str(tmp_path / "ckpt")!r}).getOrCreate())
        from martlake.operators import narrate, retrieval
        df = spark.createDataFrame([(1, "hello there")], "id long, prompt string")
        print(narrate.generate_text(df, "prompt").collect()[0].reply)
        docs = spark.createDataFrame([("d1", "hello there")], "doc_id string, text string")
        qs = spark.createDataFrame([(1, "hello")], "question_id long, question string")
        print(len(retrieval.embed_documents(docs, qs).collect()))
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=str(tmp_path), env=env, capture_output=True,
                         text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "Summary of the figures: hello there" in out.stdout and out.stdout.strip().endswith("2")


def folder_bytes(path: str) -> int:
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(path) for f in files)
