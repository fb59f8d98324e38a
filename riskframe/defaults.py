"""Default settings for both detectors. Every function that uses one accepts an override."""

SEED = 1
TEST_PCT = 20

# Cluster detector: the candidate values of k, the number of initialization steps, the iteration
# limits for the k sweep and the final fit, and the fraud rate that a cluster must exceed for its
# payments to be flagged.
CANDIDATE_KS = tuple(range(2, 16))
INIT_STEPS = 2
SWEEP_MAX_ITER = 20
KMEANS_MAX_ITER = 200
RISK_THRESHOLD_PCT = 40.0

# SVM detector: the L2 penalty, the iteration limit, and the raw margin that a payment must exceed
# to be flagged.
SVM_PENALTY = 0.01
SVM_MAX_ITER = 100
MARGIN_THRESHOLD = 0.5
