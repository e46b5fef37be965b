"""An accounts-receivable warehouse and collections forecast on Apache Spark."""

from duebook.plans.budget import Backtest, Budget
from duebook.plans.model import Receivables
from duebook.rules import Rules
from duebook.session import build_session
from duebook.sources.extracts import Extracts
from duebook.sources.store import TableStore

__all__ = [
    "Backtest",
    "Budget",
    "Extracts",
    "Receivables",
    "Rules",
    "TableStore",
    "build_session",
]
