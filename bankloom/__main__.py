from bankloom.cli import main

main()
