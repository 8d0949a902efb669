"""Readers and writers: service responses, landed text and the bar-service source."""
