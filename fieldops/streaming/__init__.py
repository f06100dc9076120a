"""Structured Streaming versions of the service totals."""

__all__ = [
    
    
]
