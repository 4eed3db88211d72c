"""Fixtures of the corpus tests: the stored sample tables, and small texts made up for the tests."""

from __future__ import annotations

import os
import re

import pytest

BLANK_WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def documents(spark, corpus_dir):
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def words_of(text: str | None) -> list[str]:
    return BLANK_WORDS.findall(lower(text or ""))
