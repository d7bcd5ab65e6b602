"""Training, tuning and scoring jobs.

Each job runs its model's full number of rounds, stages or trials unless given a lower limit.
An interrupted boosting job resumes from its last batch of trees when restarted with the
same output folder.

Features are computed over labelled and unlabelled plays together, some look ahead in the play log, and
holdout splits are random. Holdout scores are therefore optimistic compared with an out-of-time test.
"""
