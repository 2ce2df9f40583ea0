"""Monitoring for all three feeds, and a service that runs their streams together."""
