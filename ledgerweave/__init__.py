"""Analytics for graphs of wallets and the transfers between them, on Spark DataFrames."""

from ledgerweave.graph import TransferGraph
from ledgerweave.session import build_session

__all__ = ["TransferGraph", "build_session"]
