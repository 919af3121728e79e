"""End-to-end jobs: each takes a session and a data folder and returns a
DataFrame. Reference SQL constants beside a job state the same result in
plain SQL over the six tables, for cross-checking with another engine."""
