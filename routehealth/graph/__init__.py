"""Iterative algorithms over the link graph and the cable plant, implemented with joins."""
