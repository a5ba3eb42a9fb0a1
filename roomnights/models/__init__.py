"""Predictive models of occupancy and price."""
