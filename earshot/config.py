"""The monitor's settings. `monitor.toml`, next to this module, explains each of them."""

import string
import tomllib
from dataclasses import dataclass
from importlib import resources
from pathlib import Path
from typing import Self

from earshot.functions.clock import BUCKET, DAY
from earshot.operators.keywords import STRICT, KeywordOptions


@dataclass(frozen=True)
class MonitorConfig:
    """Matching and spike detection settings, shared by batch and streaming jobs."""

    brand_terms: tuple[str, ...]
    brand_anywhere: bool = False
    folded_names: bool = False
    multiline_names: bool = False
    bucket_seconds: int = BUCKET
    relative_rates: bool = False
    own_rules_only: bool = False
    event_time: bool = False
    follow_edit_logs: bool = False
    follow_rule_edits: bool = False
    keywords: KeywordOptions = STRICT

    def __post_init__(self):
        if isinstance(self.brand_terms, str) or not self.brand_terms:
            raise ValueError("brand_terms must be a non-empty list of strings")
        if self.bucket_seconds < 1 or DAY % self.bucket_seconds:
            raise ValueError("bucket_seconds must divide a day")
        object.__setattr__(self, "brand_terms", tuple(self.brand_terms))

    @property
    def rules_are_edited(self) -> bool:
        """Whether streams apply the rule change log, with or without the catalogue change log."""
        return self.follow_rule_edits or self.follow_edit_logs

    @property
    def brand_word(self) -> str:
        """The brand name (the first brand term), lowercased and without ASCII punctuation."""
        return (
            self.brand_terms[0]
            .lower()
            .translate(str.maketrans("", "", string.punctuation))
        )

    @classmethod
    def load(cls, path: str | Path | None = None) -> Self:
        """Load a TOML config file, by default the packaged one. Unknown keys raise ValueError."""
        file = Path(path) if path else resources.files("earshot") / "monitor.toml"
        settings = tomllib.loads(file.read_text(encoding="utf-8"))
        try:
            keywords = KeywordOptions(**settings.pop("keywords", {}))
            return cls(keywords=keywords, **settings)
        except TypeError as error:
            raise ValueError(f"{file}: {error}") from error


DEFAULT_CONFIG = MonitorConfig.load()
