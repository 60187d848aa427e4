"""Default thresholds and sizes for recommendations and models, and settings classes to override them."""

from dataclasses import dataclass
from typing import Literal

# Rating scale, and the score above which a rating counts as a like.
MIN_SCORE = 0.5
MAX_SCORE = 5.0
LIKE_THRESHOLD = 3.0

# Top-N size per user or genre, and the cosine similarity above which two movies are neighbours.
LIST_LENGTH = 10
NEIGHBOUR_MIN_SIM = 0.6

# Real-time scoring: recent ratings and candidates per user, the similarity above which a rating
# contributes to a candidate's score, and the micro-batch trigger interval.
HISTORY_LENGTH = 20
CANDIDATE_LIMIT = 20
EVIDENCE_MIN_SIM = 0.7
TRIGGER_SECONDS = 2.0

# Users with no activity since this timestamp (2022-01-01 00:00 UTC) are considered inactive.
ACTIVE_SINCE = 1_640_995_200

# Training defaults, and the hyperparameter grid and held-out fraction used for tuning.
REG_PARAM = 0.1
TUNING_RANKS = (50, 100, 200)
TUNING_REG_PARAMS = (0.01, 0.1)
TEST_FRACTION = 0.2
SEED = 42


@dataclass(frozen=True)
class AlsSettings:
    """Hyperparameters for an ALS model."""

    rank: int = 200
    iterations: int = 5
    reg_param: float = REG_PARAM
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or not self.reg_param > 0:
            raise ValueError(f"rank, iterations and reg_param must be positive: {self}")


@dataclass(frozen=True)
class ScoringSettings:
    """Settings for real-time recommendation scoring.

    ``seen="exclude"`` recommends movies the user has not rated; ``"only"`` ranks those they have.
    """

    history_length: int = HISTORY_LENGTH
    candidate_limit: int = CANDIDATE_LIMIT
    min_sim: float = EVIDENCE_MIN_SIM
    seen: Literal["exclude", "only"] = "exclude"

    def __post_init__(self) -> None:
        if self.history_length < 1 or self.candidate_limit < 1:
            raise ValueError(
                f"history_length and candidate_limit must be positive: {self}"
            )
        if self.seen not in ("exclude", "only"):
            raise ValueError(f"seen must be 'exclude' or 'only', not {self.seen!r}")
