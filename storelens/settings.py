"""User settings for table locations and generated table sizes."""

from __future__ import annotations

import re
import tomllib
from dataclasses import asdict, dataclass, fields
from pathlib import Path

DEFAULT_SEED = 42

_PLACEHOLDER_PATTERN = re.compile(r"<[^<>]*>")


@dataclass(frozen=True)
class Settings:
    """Tables are named ``{schema}.{prefix}_{table}{postfix}``; files and models are stored under ``folder``."""

    schema: str
    folder: str
    prefix: str = "demo"
    postfix: str = "_a"
    customers: int = 5_000
    products: int = 500
    stores: int = 50
    orders: int = 100_000
    seed: int = DEFAULT_SEED
    buckets: int = 0

    def __post_init__(self) -> None:
        unfilled = [
            name
            for name, value in asdict(self).items()
            if _PLACEHOLDER_PATTERN.search(str(value))
        ]
        if unfilled:
            raise ValueError(f"Fill in the placeholder settings: {', '.join(unfilled)}")
        for name in ("customers", "products", "stores", "orders", "buckets"):
            size = getattr(self, name)
            if not isinstance(size, int) or size < 0:
                raise ValueError(f"The setting {name} must be a count, not {size!r}")

    @classmethod
    def load(cls, path: str | Path) -> Settings:
        """Load settings from a TOML file, rejecting unknown keys to catch typos."""
        values = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        unknown = sorted(values.keys() - {field.name for field in fields(cls)})
        if unknown:
            raise ValueError(f"Unknown settings: {', '.join(unknown)}")
        return cls(**values)
