"""Holder, portfolio, trading and return analytics built on the holdings and ownership panel."""
