"""The core models: window metrics, the two staging views and the two marts."""
