from fareflow.cli import main

main()
