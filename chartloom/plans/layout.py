"""Folders a dataset's jobs write, all under the shared work folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from chartloom.session import dataset_dir


@dataclass(frozen=True)
class Layout:
    root: str

    @classmethod
    def of(cls, spark: SparkSession, tables_dir: str) -> "Layout":
        return cls(dataset_dir(spark, tables_dir))

    def staged(self, entity: str) -> str:
        return f"{self.root}/transform/{entity}"

    def raw(self, name: str) -> str:
        return f"{self.root}/raw/{name}"

    def table(self, name: str) -> str:
        return f"{self.root}/warehouse/{name}"

    def rejects(self, name: str) -> str:
        return f"{self.root}/rejects/{name}"

    def state(self, name: str) -> str:
        return f"{self.root}/state/{name}"

    def stream_checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"
