"""The batch jobs that get data in, check it, keep it current and publish the monthly report.

Each job takes a session and the helpdesk's folder. One that saves something also takes an ``output_dir``;
running it again with the same folder resumes it.
"""
