"""Structured Streaming: message sources, window detectors, alert sinks and the abuse monitor."""
