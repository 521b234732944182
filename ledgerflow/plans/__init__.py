"""Billing stages composed from the operators, one module per flow."""
