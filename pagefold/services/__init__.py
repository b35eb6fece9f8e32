"""Clients for the two external services: the page fragmentation service and the search server that indexes documents.

Each is called through a plain function, so HTTP can be swapped for any other client.
"""
