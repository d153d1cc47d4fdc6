"""Errors raised by the operators."""

from vantage.shipping import ship_by_value


class EmptyInput(ValueError):
    """A model was asked to fit on no rows (for example when every training row is incomplete)."""


ship_by_value(__name__)
