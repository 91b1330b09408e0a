"""Analyse and minimise large labelled transition systems on Spark."""

from statefold.jobs.aut import bisimulate_aut, bisimulate_aut_file, reduce_to_aut
from statefold.model import Lts
from statefold.operators.bisimulation import (
    certified_bisimulation,
    k_bisimulation,
    strong_bisimulation,
)
from statefold.operators.questions import are_bisimilar
from statefold.operators.reduction import Reduction, minimize
from statefold.plans.checkpoints import temporary_snapshots
from statefold.sources.aut import (
    AutLibrary,
    InvalidAutError,
    read_aut,
    read_aut_file,
    read_aut_text,
)
from statefold.sources.stored import open_system
from statefold.sources.tables import from_tables

__all__ = [
    "AutLibrary",
    "InvalidAutError",
    "Lts",
    "Reduction",
    "are_bisimilar",
    "bisimulate_aut",
    "bisimulate_aut_file",
    "certified_bisimulation",
    "from_tables",
    "k_bisimulation",
    "minimize",
    "open_system",
    "read_aut",
    "read_aut_file",
    "read_aut_text",
    "reduce_to_aut",
    "strong_bisimulation",
    "temporary_snapshots",
]
