"""Form 101 (the turnover sheet): computation, validation and exchange with its recipient."""
